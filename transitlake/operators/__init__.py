"""DataFrame operators: cleaning, star schema, marts, profiling, quality rules and sampling."""
