"""Column expressions shared by all jobs. They use built-in functions only and run inside the JVM."""
