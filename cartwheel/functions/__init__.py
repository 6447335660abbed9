"""Column-level building blocks: CSV field splitting, date parsing, plan ranks, text keys."""
