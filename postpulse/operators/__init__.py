"""DataFrame -> DataFrame operators of every pipeline layer.

Operators do no I/O: they take and return DataFrames (batch or streaming where
the operator is stateless), so Catalyst sees one plan from scan to sink.
"""
