"""Social-media collection lake on Spark: bronze files to typed silver tables,
URL routing and request planning, response handling and queue streams."""
