"""Column expressions shared by the operators; all stay inside whole-stage codegen."""
