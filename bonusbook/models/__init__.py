"""Statistical models fitted to the data. Only model parameters are collected to the driver."""
