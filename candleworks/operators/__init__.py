"""DataFrame operators: quality, resampling, risk, calendar and warehouse."""
