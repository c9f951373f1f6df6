"""Column expressions shared by the operators: label domains, time, statistics, replies."""
