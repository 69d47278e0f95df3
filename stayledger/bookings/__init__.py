"""Business logic for cleaning, validating, pricing and modelling bookings."""
