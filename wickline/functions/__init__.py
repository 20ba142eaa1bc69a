"""Column expressions. Nothing here reads, shuffles or writes on its own."""
