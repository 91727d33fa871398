"""Column expressions: JSON carts, prices, agents, keys, text and calendar maths.

Every function returns a native Spark ``Column`` so it stays inside
whole-stage code generation; none of them runs Python per row.
"""
