"""SQL aggregate expressions for mergeable distinct-count sketches."""

# 2^14 registers give a relative standard error of about 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(expr: str) -> str:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return (
        f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_LOG_REGISTERS})"
    )


def distinct_estimate(expr: str) -> str:
    """Estimate the number of distinct non-null values."""
    return f"hll_sketch_estimate({distinct_sketch(expr)})"
