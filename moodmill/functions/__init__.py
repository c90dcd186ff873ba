"""Column expressions. All run in the JVM, in time linear in the text length."""
