"""Domain-agnostic building blocks: staging, and skew-tolerant row selection, ordering and linking."""
