"""Jobs over a folder of tables: loads, reports and checks."""
