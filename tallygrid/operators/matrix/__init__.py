"""Matrix operators.

*Entries* are raw ``i, j, v`` rows with zero-based indices. *Cells* are valid entries deduplicated to one value
per position. *Blocks* are dense tiles of a fixed shape. Matrix dimensions are not stored; missing cells are 0.
"""
