"""DataFrame operators: classification, development, valuation, treaties and checks."""
