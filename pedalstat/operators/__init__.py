"""DataFrame operators: joins, aggregates, profiling, binning, inference, resampling."""
