"""Query plans: the ten analyses, their vehicle-level forms, building blocks and extract jobs."""
