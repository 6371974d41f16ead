['Incident ID', 'Dispatch Date / Time', 'Start_Date_Time', 'End_Date_Time',
 'City', 'State', 'Latitude', 'Longitude']
