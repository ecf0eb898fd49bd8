-- The names of the trip columns, in file order.
SELECT ['tripduration', 'starttime', 'stoptime', 'startstationid', 'startstationname',
        'startstationlatitude', 'startstationlongitude', 'endstationid', 'endstationname',
        'endstationlatitude', 'endstationlongitude', 'bikeid', 'usertype', 'birthyear', 'gender']
