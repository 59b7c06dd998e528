"""DataFrame-in, DataFrame-out operators over panels."""
