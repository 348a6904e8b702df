"""Business rules and reports for the order system, implemented as DataFrame transformations."""
