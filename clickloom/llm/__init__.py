"""Text corpus preprocessing for language model training.

Unless documented otherwise, an operator returns one row per input row and adds its results as
columns. An output column replaces any input column of the same name; all other columns pass through
unchanged, regardless of name. Null text is treated as empty, and empty input produces empty output.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return.
"""
