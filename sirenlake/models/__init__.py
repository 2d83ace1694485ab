"""Models of response times and call volumes. Predictive models are evaluated on a holdout of the latest data."""
