"""Query plans: the reports and the jobs built on them."""
