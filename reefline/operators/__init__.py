"""DataFrame -> DataFrame operators. None of them collects rows or reads the clock."""
