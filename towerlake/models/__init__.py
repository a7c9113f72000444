"""Models fitted to the readings. Fitting runs in Spark; only bounded-size parameters are collected to the driver."""
