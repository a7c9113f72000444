quantile_cont(data_volume_mb, 0.75) + 3 * (quantile_cont(data_volume_mb, 0.75) - quantile_cont(data_volume_mb, 0.25))
