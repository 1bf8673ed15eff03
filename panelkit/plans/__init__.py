"""Plans that compose operators: the layer jobs, reports and dashboard datasets."""
