"""Portfolio analyses and business rules, implemented as DataFrame transformations."""
