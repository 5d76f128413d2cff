"""Store, website and vendor sales: cleaning, table maintenance and reporting."""
