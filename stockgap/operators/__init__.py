"""Generic DataFrame operators that Spark lacks, designed so no key has to fit in a single task."""
