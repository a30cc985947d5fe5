"""DataFrame operators: selection, competition, engagement, forecasts and checks."""
