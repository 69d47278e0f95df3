"""Business reports on valid bookings."""
