"""Analytical marts at unique customer, cohort month and seller grain."""
