"""Machine learning on the sales facts. Predictive models train only on facts before a cutoff and
return actuals alongside predictions, so every run is also a backtest on held-out months.
"""
