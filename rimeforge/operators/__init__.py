"""Generic DataFrame operators, parameterized by column names, symbol lists and rules."""
