"""Column expressions shared by the operators: taxonomy, rules, time parts and text parsing."""
