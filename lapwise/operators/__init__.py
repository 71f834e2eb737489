"""DataFrame-to-DataFrame operators: cleaning, tables, pit loss, models, strategy."""
