SELECT dataset AS table_name, true AS is_external, path AS location,
       if(dataset LIKE 'tripdata%',
          array_to_string({{trip_column_names}}, ','),
          'last_updated,address,renting,returning,uid,empty_slots,free_bikes,id,latitude,'
              || 'longitude,name,timestamp') || ',corrupted' AS column_names,
       row_count
FROM {{product_run}}
