"""Generic DataFrame operators: list explode, ranks and top-k, quality gates and audits,
set difference, graph algorithms, set similarity, sketches, keyed sampling and
Python predicates. None of them knows about films."""
