"""Reports, scripts and predictive models built from the history of migration runs."""
