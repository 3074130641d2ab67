"""DataFrame operators: search hits, classification, history, trends and reports."""
