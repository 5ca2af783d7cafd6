"""Column helpers: pure ``Column -> Column`` expressions that stay inside the JVM."""
