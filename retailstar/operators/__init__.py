"""Reusable relational building blocks: size-checked dimension joins,
distributed global numbering and tiling, fact transforms and integrity
checks."""
