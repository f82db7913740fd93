"""Road traffic counts and the effect of traffic on response times."""
