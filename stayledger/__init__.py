"""Clean, validate, price and report on hotel bookings with Apache Spark."""
