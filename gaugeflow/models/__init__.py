"""Models trained on the discharge series. They take the output of `filter_calendar_years`.

Training is distributed; only fixed-size aggregates, such as a covariance matrix, are collected to the driver.
"""
