"""Column expressions for keys, numbers, dates, JSON and spreadsheet text. All run in the JVM."""
