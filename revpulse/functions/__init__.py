"""Column expressions for dates, amounts, business rules and text. All run natively in the JVM."""
