"""Column expressions shared by the operators and jobs.  All run inside the JVM."""
