"""``DataFrame -> DataFrame`` operators for profiling, identity imputation and cleaning."""
