"""Column expressions: seeded hashing, polynomial powers, activations, losses."""
