"""The exchange's business logic, implemented as DataFrame transformations."""
