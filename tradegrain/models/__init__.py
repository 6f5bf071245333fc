"""Estimators and predictive models. Spark aggregates the rows; numpy only solves systems of bounded size."""
