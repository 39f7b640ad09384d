"""Writers for tables, topics, live views and warehouses."""
