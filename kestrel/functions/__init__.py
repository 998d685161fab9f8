"""Column expressions shared by the operators: path rules, key recovery, days and weeks, line parsing."""
