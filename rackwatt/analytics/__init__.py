"""Reports built on the standard metrics: energy and carbon accounting, capacity, tenants and data quality."""
