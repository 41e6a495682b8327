"""Column functions shared by the operators: JSON, names, numbers and times."""
