"""Blocks of made-up pages whose text is known, with the end tags left out that HTML lets one leave out."""

import random

import pytest

from lapwise.llm.page_text import page_blocks

PAGES = {
    "<article><p class='notice'>x<p>one<p>two</article>": "one|two",
    "<article><p class='ad'>buy<p>one</p><p>two</p></article>": "one|two",
    "<article><ul><li class=share>s<li>one<li>two</ul><p>three</article>": "one|two|three",
    "<article><p title=it's>hello</p><p>next</p></article>": "hello|next",
    "<article>a<span class='widget'>12</span>b</article>": "a12b",
    "<article>a<span class='ad'>12</span>b</article>": "ab",
    "<article><h1>t</h1><section id='login'><p>How login works</p></section></article>": "t|How login works",
    '<article><h2 id="search">Search</h2><p>x</p></article>': "Search|x",
    "<article><h2 id=comments>About comments</h2>x<div id=comments>me too</div></article>": "About comments|x",
    "<article><table><tr><td>a<td class=ad>b<td>c<tr><td>d<table><tr><td>e</table>f</table>g</article>": "a|c|d|e|f|g",
    "<article><dl><dt>a<dd class=promo>b<dt>c<dd>d</dl></article>": "a|c|d",
    "<article><ul><li>a<ul><li>b</ul>c<li>d</ul></article>": "a|b|c|d",
    "<article><div class=ad><p>x</div>one</p>two</article>": "one|two",
    "<nav><p>menu<article><b>one</article>two": "one",
    '<article><a title="a > b" href=x>one</a> < two & &lt;b&gt;</article>': "one < two & <b>",
    "<article>one<!-- <p> two --><script>'<p>'</script> three<": "one three<",
    "<article><p>one<nav>menu<p>more</nav>two": "one|two",
    "": "", "<article></article>": "", "<p": "<p",
}


@pytest.mark.parametrize("page", PAGES)
def test_known_pages(page):
    assert "|".join(page_blocks(page)[0]) == PAGES[page]


def made_up_element(rng, depth, blocks, kept):
    """HTML of a random element; what belongs to the main text is added to `blocks`."""

    def text(kept):
        word = f"w{rng.randrange(10**6)}"
        if kept:
            blocks.append(word)
        return rng.choice(["{}", " {}\n", "<b>{}</b>", "<i class=x>{}</i>"]).format(word)

    kind = rng.choice(["p", "p", "list", "table", "div", "terms", "left out"] if depth < 4 else ["p", "left out"])
    inner = lambda kept: "".join(made_up_element(rng, depth + 1, blocks, kept) for _ in range(rng.randint(0, 3)))
    end = lambda tag: rng.choice(["", f"</{tag}>"])
    name = lambda: rng.choice([("", True), ("", True), (" class='ad top'", False), (" role=navigation", False)])
    if kind == "p":
        attributes, stays = name()
        return f"<p{attributes}>{text(kept and stays)}{end('p')}"
    if kind == "left out":
        return rng.choice(["<aside>{}</aside>", "<div class=sidebar>{}</div>", "<form>{}</form>"]).format(text(False) + inner(False))
    if kind == "div":
        return f"<div>{text(kept)}{inner(kept)}</div>"
    outer, tags = {"list": ("ul", ["li"]), "table": ("table", ["td", "th"]), "terms": ("dl", ["dt", "dd"])}[kind]
    items = []
    for _ in range(rng.randint(1, 4)):
        tag, (attributes, stays) = rng.choice(tags), name()
        start = "<tr>" if kind == "table" and (not items or rng.random() < 0.3) else ""
        items.append(f"{start}<{tag}{attributes}>{text(kept and stays)}{inner(kept and stays)}{end(tag)}")
    return f"<{outer}>{''.join(items)}</{outer}>"


def test_random_pages_give_their_known_text():
    for seed in range(400):
        rng, blocks = random.Random(seed), []
        body = "".join(made_up_element(rng, 0, blocks, True) for _ in range(4))
        found, in_question = page_blocks(f"<html><body><div class=menu>no</div><article>{body}</article><footer>no</footer>")
        assert found == blocks and not any(in_question), seed
