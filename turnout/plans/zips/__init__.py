"""Response and handling times by ZIP code, in both cities."""
