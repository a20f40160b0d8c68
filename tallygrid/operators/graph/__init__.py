"""Graph operators.

Operators take an edge table of ``src, dst``: a vertex and one out-neighbour. A null ``dst`` declares ``src``
without an edge. Duplicate edges count once. ``src`` must not be null; ``edges.valid_edges`` drops such rows.
"""
