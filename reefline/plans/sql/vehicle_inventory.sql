-- Vehicles with distinct sorted capabilities and IMEIs.
SELECT id, plate, type, status, odometer_km,
       list_sort(list_distinct(capabilities)) AS capabilities,
       list_sort(list_distinct(device_imeis)) AS device_imeis
FROM vehicles
