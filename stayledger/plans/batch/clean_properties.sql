SELECT row_id, property_id, property_name, country, region, room_count
FROM properties
