"""The expedition retailer's data lake: raw loads, audits and reports on its feeds."""
