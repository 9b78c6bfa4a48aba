"""Building blocks for scalable query plans: size checks, skew-resistant joins, tiling and lineage truncation."""
