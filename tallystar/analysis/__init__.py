"""Product, customer, staff and revenue analyses. All use revenue-eligible order lines only."""
