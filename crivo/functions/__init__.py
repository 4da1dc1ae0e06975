"""Column-level functions. All use built-in Spark expressions and run entirely in the JVM."""
