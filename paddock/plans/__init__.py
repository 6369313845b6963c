"""The jobs as DataFrame plans: loads, derived tables, reports, lap analytics, ranking."""
