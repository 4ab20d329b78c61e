-- The tire incentive for `tires` against the objectives `low`, `middle` and `high`.
greatest(if(tires >= low, 100, 0), if(tires >= middle, 150, 0), if(tires >= high, 250, 0))
